WITH ages AS (SELECT 2025 - birth_year::BIGINT AS age FROM players)
SELECT (trunc(age / 10) * 10)::INTEGER AS tranche, count() AS nb
FROM ages
WHERE age IS NOT NULL
GROUP BY ALL
ORDER BY ALL
