"""Report plans: each function takes ``(spark, data_dir)``, reads the shop's exports and returns a DataFrame.

Next to each plan sits a SQL constant, named for what it computes, that
states the same result over the exports registered as views; tests compare
the two.
"""
