"""Small neural networks for EEG segments and visit sequences, trained data-parallel on Spark."""
