"""Composable DataFrame operators: validation, typing, star joins, ranking,
upserts, approximate aggregates and basket mining."""
