SELECT 10 AS max_iterations, 0.01::DOUBLE AS tolerance
