SELECT array_to_string(rest.items, ',') AS antecedent, consequent, whole.n_programs, whole.support,
       whole.n_programs / rest.n_programs AS confidence, confidence / single.support AS lift
FROM (SELECT *, unnest(items) AS consequent FROM v_itemsets) whole
JOIN v_itemsets rest ON rest.items = [item FOR item IN whole.items IF item <> consequent]
JOIN v_itemsets single ON single.items = [consequent]
WHERE confidence >= 0.5
