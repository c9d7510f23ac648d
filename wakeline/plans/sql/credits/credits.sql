-- Keyed by the movie alone, so a change of director is an update.
CREATE TABLE MovieCredits (
  movie_id STRING,
  director_id STRING,
  movie STRING,
  director STRING,
  PRIMARY KEY (movie_id) NOT ENFORCED
)
TBLPROPERTIES ('topic' = 'movie-credits', 'key.format' = 'raw', 'value.format' = 'json')
