"""End-to-end jobs. Each takes input tables and an output folder, and overwrites its output on rerun."""
