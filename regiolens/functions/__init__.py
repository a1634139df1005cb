"""Column expressions used by the jobs: text, times, numbers, hashes, URLs."""
