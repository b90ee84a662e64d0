"""What is done with expression afterwards. Inputs are (transcript_cluster, sample, value)."""
