SELECT avg(2025 - birth_year::BIGINT) AS age_moyen FROM players
