-- The people dump with processed column names.
SELECT nconst AS name_id, primaryName AS primary_name, birthYear AS birth_year, deathYear AS death_year,
       primaryProfession AS primary_profession, knownForTitles AS title_ids
FROM name_basics
