"""Rating models, graph metrics and forecasts fitted to game data."""
