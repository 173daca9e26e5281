"""Session-level helpers: where jobs keep state, and file-system checks.

Jobs that write (checkpoints, staged tables, sinks) keep their files under the
shared folder the cluster names in ``spark.checkpoint.dir``.  The setting is
read from the session; nothing here picks a machine-local folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def state_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (error when unset)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that keep state need a shared "
            "folder; set it when the session is built"
        )
    return root.rstrip("/")


# Session setting naming a sub-folder of the state root, to keep the state of
# separate environments (or test sessions) apart.
NAMESPACE_CONF = "tillroll.state.namespace"


def _base(spark: SparkSession) -> str:
    # By default state is kept per library version, so a release whose stream
    # state differs never resumes a checkpoint written by an older one.
    from tillroll import __version__

    namespace = spark.conf.get(NAMESPACE_CONF, None) or f"v{__version__}"
    return f"{state_root(spark)}/tillroll/{namespace}"


def input_files(spark: SparkSession, *paths: str) -> set[str]:
    """Path, length and modification time of every data file at or below ``paths``."""
    found = set()
    for path in paths:
        fs, p = _hadoop_path(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            if f.getPath().getName()[0] in "_.":
                continue
            found.add(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return found


def _tag(*parts: str) -> str:
    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]


def snapshot_folder(spark: SparkSession, job: str, *paths: str) -> str:
    """The folder for what a job derives from exactly these input files.

    A replaced, added or removed file leads to another folder, so stored results
    are never stale and never overwritten.
    """
    return f"{_base(spark)}/{job}/{_tag(*sorted(input_files(spark, *paths)))}"


def stream_folder(spark: SparkSession, job: str, *paths: str) -> str:
    """The state folder of a stream over input files that may be joined by more.

    The same job resumes from its checkpoint as long as all files it has seen
    before are unchanged; otherwise it starts with a new, empty state.
    """
    root, now = f"{_base(spark)}/{job}/{_tag(*paths)}", input_files(spark, *paths)
    states = sorted((int(n.rpartition("-")[2]) for n in list_names(spark, f"{root}/state-*")), reverse=True)
    state = f"{root}/state-{states[0] if states else 0}"
    if states and not set(read_text(spark, f"{state}/inputs").splitlines()) <= now:
        state = f"{root}/state-{states[0] + 1}"
    write_text(spark, f"{state}/inputs", "\n".join(sorted(now)))
    return state


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return ""
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _hadoop_path(spark, path)
    stream = fs.create(p, True)
    stream.write(bytearray(text.encode()))
    stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a text file that appears whole or not at all."""
    fs, target = _hadoop_path(spark, path)
    hidden = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    write_text(spark, hidden, text)
    if not fs.rename(_hadoop_path(spark, hidden)[1], target):
        raise OSError(f"could not write {path}")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the state root."""
    return f"{_base(spark)}/{job}/run-{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` (any Hadoop file system)."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files or folders matching a glob ``pattern``."""
    fs, p = _hadoop_path(spark, pattern)
    found = fs.globStatus(p)
    return [st.getPath().getName() for st in found] if found else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _hadoop_path(spark, path)
    fs.create(p, True).close()


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint under the state root.

    Used where one result is read twice and must be bit-identical both times
    (for example floating-point sums that are joined back on their value).
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{state_root(spark)}/tillroll/rdd-checkpoints")
    return df.checkpoint(eager=True)
