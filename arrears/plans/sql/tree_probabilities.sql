-- Walks every tree for each "row_no" of the relation "scored_rows", by the values in the relation "row_values".
WITH RECURSIVE nodes AS ${deployed_nodes},
walk AS (
    SELECT row_no, unnest((SELECT list(tree_no) FROM deployed_trees)) AS tree_no, 1::BIGINT AS node_no FROM scored_rows
    UNION ALL
    SELECT row_no, tree_no,
        CASE WHEN coalesce(number_value <= threshold, list_contains(categories, text_value), missing_left)
            THEN 2 * node_no ELSE 2 * node_no + 1 END
    FROM walk JOIN nodes USING (tree_no, node_no) LEFT JOIN row_values USING (row_no, feature_name)
    WHERE leaf_value IS NULL
)
SELECT row_no, 1 / (1 + exp(-sum(leaf_value))) AS default_probability
FROM walk JOIN nodes USING (tree_no, node_no)
GROUP BY row_no
