"""DataFrame transformations that turn feed pages into alerts, and their building blocks."""
