SELECT if(result = '0.5-0.5', '1/2-1/2', result) AS result, count() AS nb FROM games GROUP BY 1
