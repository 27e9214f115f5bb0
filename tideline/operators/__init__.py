"""Generic DataFrame transformations with no profile-specific logic."""
