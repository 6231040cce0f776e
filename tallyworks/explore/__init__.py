"""Dashboard datasets: column profiles, slicer options, rankings, histograms and box plot statistics."""
