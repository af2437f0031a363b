"""Build the master table, with one labelled row per order, from the nine raw tables."""
