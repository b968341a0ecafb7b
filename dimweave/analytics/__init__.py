"""Reports and models over the customer feed and the dimensions built from it."""
