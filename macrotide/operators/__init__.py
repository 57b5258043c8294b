"""Generic DataFrame transformations, independent of domain concepts such as prices or bonds."""
