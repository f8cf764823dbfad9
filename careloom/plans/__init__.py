"""End-to-end jobs that read from input paths and write to output paths.

Each job writes named subdirectories under its ``output`` path and overwrites them on rerun.
"""
