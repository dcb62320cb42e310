"""Column functions shared by the operators: dates, item keys, tuple text."""
