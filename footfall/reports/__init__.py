"""Reports: DataFrame transformations that leave reading input and writing output to the caller."""
