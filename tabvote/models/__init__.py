"""The three classifiers and their ensemble: distributed fitting, scoring, saving and loading."""
