"""Column expressions shared by the jobs: text, money, validation rules and slugs."""
