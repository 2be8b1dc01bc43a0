WITH moves AS (SELECT *, -seq AS rank FROM ${asset_movements})
SELECT * FROM ${best_rank_first_of_moves}
