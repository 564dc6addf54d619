SELECT player_id, nom AS name, titre AS title, pays AS country, elo_standard AS rating, elo_rapid,
    elo_blitz, try_cast(trunc(annee_naissance) AS INTEGER) AS birth_year, sexe AS gender,
    list_date, arrival_no
FROM players_import
WHERE player_id IS NOT NULL AND nom IS NOT NULL
