"""Models trained on the listing history."""
