"""End-to-end batch jobs. Each commits its tables to an output folder and is safe to rerun."""
