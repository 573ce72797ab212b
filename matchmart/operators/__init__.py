"""Generic DataFrame operators; the football vocabulary stays in ``plans``."""
