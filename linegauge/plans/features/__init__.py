"""Machine feature table queries, feature serving and incremental updates."""
