"""Column expressions shared by training and serving."""
