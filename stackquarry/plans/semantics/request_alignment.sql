SELECT edit_id, template_format, alignment, median(alignment) OVER (PARTITION BY template_format) AS format_median
FROM template_edits
LEFT JOIN (
    SELECT edit_id, list_cosine_similarity(request_embedding::DOUBLE[], expected_embedding::DOUBLE[]) AS alignment
    FROM template_edits
    WHERE 2 = len([
        vector FOR vector IN [request_embedding, expected_embedding]
        IF len(vector) = 32 AND len([x FOR x IN vector IF isfinite(x)]) = 32 AND len([x FOR x IN vector IF x <> 0]) > 0
    ])
) USING (edit_id)
