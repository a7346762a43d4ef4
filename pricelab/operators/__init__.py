"""DataFrame operators over quotes, change rows, panels, features and series."""
