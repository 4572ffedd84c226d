"""Analytics over the history table and the message log. Each analysis takes DataFrames and returns a DataFrame."""
