"""Load plans: which steps make up a batch, and in what order."""
