"""Analyses of the Silver history: careers, squads, standings, scouting and the transfer network."""
