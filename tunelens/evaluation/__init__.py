"""Classification and ranking metrics computed from prediction tables."""
