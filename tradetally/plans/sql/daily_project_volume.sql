SELECT * FROM ${sort_result}
