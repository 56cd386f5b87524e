-- The repositories whose rows all permit redistribution.
SELECT id AS repository FROM repositories WHERE id IS NOT NULL GROUP BY id HAVING bool_and(redistributable IS TRUE)
