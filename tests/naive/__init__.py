"""Simple, unoptimised reference implementations of the jobs in plain Python. They share no logic with the library."""
