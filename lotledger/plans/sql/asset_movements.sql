WITH moves AS ${movements}
SELECT * FROM ${stock_of_moves}
