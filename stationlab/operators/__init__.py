"""Table operators: each takes DataFrames and returns a DataFrame, with no action unless documented."""
