-- The cell texts that stand for a missing value.
SELECT ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A',
        '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS markers
