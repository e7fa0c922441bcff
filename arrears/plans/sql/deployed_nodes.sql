SELECT tree_no, unnest(nodes, max_depth := 2) FROM deployed_trees
