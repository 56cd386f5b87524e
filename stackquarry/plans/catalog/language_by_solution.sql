SELECT language, row_number() OVER (ORDER BY count(*) DESC, language)::INT - 1 AS position,
       count(*) FILTER (solution = 'AWS CDK') AS aws_cdk,
       count(*) FILTER (solution = 'CDKTF') AS cdktf,
       count(*) FILTER (solution = 'Pulumi') AS pulumi,
       count(*) FILTER (solution NOT IN ('AWS CDK', 'CDKTF', 'Pulumi')) AS other,
       count(*) AS total
FROM v_programs
WHERE solution IS NOT NULL AND language IS NOT NULL
GROUP BY language
