"""End-to-end jobs that validate arguments, run operators on input paths and write the results."""
