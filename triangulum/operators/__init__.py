"""Graph operators: DataFrame in, DataFrame out, chainable with ``DataFrame.transform``."""
