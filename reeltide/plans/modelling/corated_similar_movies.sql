SELECT * FROM $movie_neighbours
