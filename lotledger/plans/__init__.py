"""Named queries over a folder of input tables.

Each takes a session and the folder and returns a DataFrame. Those that run a job also take an `output` location, save
their results there and return what they read back. Without one they use scratch space that ends with the application.
"""
