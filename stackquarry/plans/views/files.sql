-- Source files with what their paths tell.
SELECT *,
       string_split(path, '/')[-1] AS file_name,
       regexp_replace(path, '[^/]*$', '') AS folder,
       regexp_matches(path, '(^|/)(node_modules|\.git)/') AS vendored,
       CASE file_name WHEN 'cdk.json' THEN 'AWS CDK' WHEN 'cdktf.json' THEN 'CDKTF'
                      WHEN 'Pulumi.yaml' THEN 'Pulumi' WHEN 'Pulumi.yml' THEN 'Pulumi' END AS solution,
       CASE regexp_extract(path, '\.\w+$') WHEN '.cs' THEN 'csharp' WHEN '.go' THEN 'go' WHEN '.java' THEN 'java'
            WHEN '.js' THEN 'javascript' WHEN '.py' THEN 'python' WHEN '.ts' THEN 'typescript' END AS language
FROM source_files
