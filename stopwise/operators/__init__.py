"""Generic DataFrame operators. Survey-specific names are defined in ``presets``."""
