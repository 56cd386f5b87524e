SELECT program, name, finding, repository, resource_type, min(rule_id) AS rule_id FROM v_setting_checks WHERE flagged
GROUP BY ALL
