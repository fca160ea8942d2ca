"""DataFrame operators built from ``humeur.functions``."""
