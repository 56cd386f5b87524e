SELECT repository, n_license_files, licenses, redistributable FROM v_found_licenses
