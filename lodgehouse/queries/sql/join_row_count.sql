SELECT count(*) AS obt_rows FROM ${one_big_table}
