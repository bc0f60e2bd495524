"""Column expressions shared by the reports: exact rounding and date arithmetic."""
