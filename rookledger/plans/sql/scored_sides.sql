SELECT *, MAP {'W': 1, 'D': 0.5, 'L': 0}[outcome]::DOUBLE AS score FROM (${game_sides})
