SELECT array_to_string(items, ',') AS itemset, len(items)::INT AS n_types, n_programs, support FROM v_itemsets
