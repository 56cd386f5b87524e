WITH rules AS (
    SELECT rest.items, consequent, whole.n_programs / rest.n_programs AS confidence
    FROM (SELECT *, unnest(items) AS consequent FROM v_itemsets) whole
    JOIN v_itemsets rest ON rest.items = [item FOR item IN whole.items IF item <> consequent]
    WHERE round(confidence, 9) >= 0.9
)
SELECT program, consequent AS missing_type, count(*) OVER (PARTITION BY program, consequent) AS n_rules,
       array_to_string(items, ',') AS antecedent, confidence
FROM (SELECT program, list(shared_type) AS types FROM v_baskets GROUP BY ALL)
JOIN rules ON list_has_all(types, items) AND NOT list_contains(types, consequent)
QUALIFY row_number() OVER (PARTITION BY program, consequent ORDER BY round(confidence, 9) DESC, len(items), antecedent) = 1
