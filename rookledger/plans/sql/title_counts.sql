FROM players SELECT title, count() AS nb GROUP BY ALL ORDER BY nb DESC, title NULLS FIRST
