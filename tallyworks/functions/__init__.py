"""Column expressions shared by the reports: parsing, exact rounding, labels and formats."""
