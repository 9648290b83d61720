"""srcprov: source-code provenance analytics on Spark.

Four jobs, all expressed as DataFrame plans:

* ingest  - fingerprint every file version of a forest of repositories
            (exact hash, similarity digest, patch fingerprint) and compact
            redundant copies across repositories of a project;
* verify  - classify the files of unpacked source drops against known
            package contents and the upstream fingerprint store;
* compare - measure drift between tagged snapshots, file by file and per pair;
* trace   - recover, from build syscall logs, the pre-existing source files a
            build really read.

Packages: ``sources`` (readers and writers), ``functions`` (column
expressions and the digest kernel), ``operators`` (DataFrame -> DataFrame
building blocks), ``plans`` (whole jobs over a folder of tables) and
``streaming`` (incremental ingest).
"""

__version__ = "0.1.0"
