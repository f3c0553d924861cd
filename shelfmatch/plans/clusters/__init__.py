"""Entity resolution: clustering and linking records that refer to the same entity."""
