-- Each model output once, with its confidence.
SELECT DISTINCT *,
       if(len(probabilities) = len(classes) AND len([p FOR p IN probabilities IF NOT isnan(p)]) = len(classes),
          list_max(probabilities), NULL) AS confidence
FROM model_outputs
