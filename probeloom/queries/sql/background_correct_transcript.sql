SELECT sample, probe, transcript_cluster, intensity_value FROM ({{stream_background_correct}})
