"""Models trained on stored comments, service scores and moderators' verdicts."""
