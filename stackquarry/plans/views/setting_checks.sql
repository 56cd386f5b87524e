-- Each resource with each setting rule: whether the rule fires, and whether it could.
SELECT program, name, repository, resource_type, solution, label AS finding, rule_id,
       list_has_all(facts, terms) AS flagged,
       list_has_all(props, [split_part(term, '=', 1) FOR term IN terms]) AS exposed
FROM (
    SELECT *, coalesce([setting.prop || '=' || setting.val FOR setting IN settings], []) AS facts,
           coalesce([setting.prop FOR setting IN settings IF setting.val IS NOT NULL], []) AS props
    FROM v_nodes
)
JOIN scan_rules ON rule_set = 'setting' AND list_count(terms) = len(terms)
