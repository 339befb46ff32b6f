"""Reading the input files, seeding lookups and keeping written tables."""
