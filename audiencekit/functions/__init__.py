"""Column expressions shared by the jobs: UTC calendar helpers, label
normalisation and keyed random draws."""
